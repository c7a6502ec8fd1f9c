"""Storage for jobs: scratch space, named output files and tables overwritten by slice."""
