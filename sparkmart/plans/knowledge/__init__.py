"""Knowledge-base jobs: chunking, tokens, hashed embeddings, lexical and hybrid search."""
