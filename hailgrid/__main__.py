from hailgrid.cli import main

main()
