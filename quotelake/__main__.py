"""Entry point for ``python -m quotelake`` and for ``spark-submit``."""

from quotelake.plans.cli import main

if __name__ == "__main__":
    main()
