"""Large-scale preparation of text, web pages and embeddings for model training."""
