from hailgrid.llm.cli import main

main()
