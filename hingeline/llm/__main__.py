"""Run a corpus job from the command line: ``python -m hingeline.llm JOB DATA_DIR``."""

from hingeline import plans
from hingeline.__main__ import main
from hingeline.llm import jobs

if __name__ == "__main__":
    main(jobs=plans.jobs([jobs]))
