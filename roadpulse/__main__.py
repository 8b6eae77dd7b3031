from roadpulse.cli import main

main()
