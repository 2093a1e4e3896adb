from thermolake.cli import main

main()
