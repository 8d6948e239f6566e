"""Money laundering detection rules and transfer graph analysis."""
