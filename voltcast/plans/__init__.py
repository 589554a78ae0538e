"""End-to-end jobs: backtests, result documents, request answering, model search."""
