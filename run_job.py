"""Command-line entry point for ``spark-submit run_job.py JOB DATA_DIR``."""

from hingeline.__main__ import main

if __name__ == "__main__":
    main()
