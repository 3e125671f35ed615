from recordflow.cli import main
from recordflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, purpose="Prepare text for training language models.")
