import os

# The brute-force fits solve many tiny systems, where numpy's multithreading only adds contention.
os.environ.setdefault("OMP_NUM_THREADS", "1")
