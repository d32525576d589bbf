from rankprep.cli import main

main()
