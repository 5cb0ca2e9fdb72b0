import os

# The matrices are small, and idle BLAS threads would spin on the cores that Spark needs.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
