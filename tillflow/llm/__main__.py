from tillflow.llm.cli import main

main()
