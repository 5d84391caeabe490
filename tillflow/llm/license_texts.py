"""License texts and notices to scan for, in their publishers' standard wording."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A license text or notice. Matches must contain ``key_words``, to rule out similar ones."""

    license: str
    category: str
    text: str
    key_words: str = ""


_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# SPDX identifier, variant name and version of each GNU license.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Short name, long name and category of each Creative Commons license.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "proprietary"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "proprietary"),
)

_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Many license texts start with this phrase, so it is only binding if no license is granted.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT_TEXT),
    LicenseTemplate("MIT", "permissive", "under the MIT License", "MIT"),
    LicenseTemplate("ISC", "permissive", _ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TEXT),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_TEXT} {_NO_ENDORSEMENT_CLAUSE}", "endorse"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_TEXT, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache License Version 2.0", "Apache License 2"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License 2.0", "Apache 2"),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL_TEXT, "Mozilla"),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "Mozilla Public License Version 2.0", "Mozilla 2"
    ),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE_TEXT),
    LicenseTemplate("CC0-1.0", "public-domain", "under CC0 1.0 Universal", "CC0"),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved"),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            text.format(variant, version),
            f"{variant} {version}",
        )
        for license_id, variant, version in _GNU_LICENSES
        for text in (_GNU_TEXT, "GNU {} Public License, version {}")
    ),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            f"GNU {variant} Public License v{version}",
            f"{variant} v{version}",
        )
        for license_id, variant, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            category,
            f"{name} {version}",
            f"{name} {version}",
        )
        for short_name, long_name, category in _CC_LICENSES
        for version in _CC_VERSIONS
        for name in (
            f"CC {short_name}",
            f"Creative Commons {long_name if version == '4.0' else long_name.replace('atives', 's')}",
        )
    ),
)

# Maps the SPDX identifiers used in source files to their license category.
SPDX_CATEGORIES = {
    **{
        license_id: category
        for license_id, category, *_ in TEMPLATES
        if license_id != ALL_RIGHTS_RESERVED
    },
    **dict.fromkeys(("0BSD", "BSL-1.0", "Zlib"), "permissive"),
    **dict.fromkeys(("EPL-2.0", "EUPL-1.2"), "copyleft"),
}
