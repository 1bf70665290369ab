from lendtally.cli import main

main()
