from farelake.cli import main

main()
