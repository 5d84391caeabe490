SELECT * FROM $sales WHERE event_type = 'order'
