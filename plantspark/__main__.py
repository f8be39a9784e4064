from plantspark.cli import main

main()
