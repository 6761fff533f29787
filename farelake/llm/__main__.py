from farelake.llm.cli import main

main()
