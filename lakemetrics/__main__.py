from lakemetrics.jobs import main

main()
