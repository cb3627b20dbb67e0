from forumlens.cli import main

main()
