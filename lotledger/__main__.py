"""Entry point for ``python -m lotledger`` and ``spark-submit``."""

from lotledger.cli import main

raise SystemExit(main())
