from viewlake.cli import main

main()
