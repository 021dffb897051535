"""Entry point for `python -m patientfold` and `spark-submit`."""

from patientfold.cli import main

if __name__ == "__main__":
    main()
