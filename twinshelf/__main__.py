from twinshelf.cli import main

main()
