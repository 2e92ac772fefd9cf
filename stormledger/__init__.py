"""Catastrophe loss analytics and exposure loading on Apache Spark."""

from stormledger.settings import EpMethod, Simulation

__all__ = ["EpMethod", "Simulation"]
