"""CLI entry point. Also serves as the application file for spark-submit."""

from stormledger.cli import main

main()
