"""Plans: compositions of operators into whole runs, and the jobs that write them."""
