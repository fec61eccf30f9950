"""Identify commodities whose response to rainfall predicts a country's income class."""

from harvestlens.session import build_session
from harvestlens.settings import StudySettings

__all__ = ["StudySettings", "build_session"]
