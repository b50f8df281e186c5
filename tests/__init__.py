"""Library tests. All IDs, texts, URLs and response bodies are synthetic."""
