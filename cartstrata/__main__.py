from cartstrata.cli import main

main()
