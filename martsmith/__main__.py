from martsmith.cli import main

main()
