"""Text preprocessing operators for LLM training. See ``README.md`` in this directory."""
