"""Command line: `python -m swapmeet.llm JOB DATA_DIR`. Without arguments it lists the jobs."""

from swapmeet import cli, llm

if __name__ == "__main__":
    cli.main(packages=[llm])
