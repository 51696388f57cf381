"""Entry point for ``python -m ridecast`` and ``spark-submit``."""

from ridecast.cli import main

if __name__ == "__main__":
    main()
