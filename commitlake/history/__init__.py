"""Branch, commit and repository name history, reconstructed from ordered events."""
