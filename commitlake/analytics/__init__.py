"""Repository, contributor and automation reports that extend the gold tables."""
