from stayscope.cli import main

main()
