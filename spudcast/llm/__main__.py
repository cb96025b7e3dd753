"""Entry point for the corpus CLI; also the application file to pass to ``spark-submit``."""

from spudcast.llm.cli import main

if __name__ == "__main__":
    main()
