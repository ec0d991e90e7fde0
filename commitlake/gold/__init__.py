"""The gold layer: repository health, branch activity and contributor consistency."""
