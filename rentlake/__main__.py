from rentlake.cli import main

main()
