"""Embeddings: retrieval evaluation, triplet mining, and training a projection that separates identities."""
