from rxassay.cli import main

main()
