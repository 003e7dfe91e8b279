"""Predictive models: boosted trees, rating offsets, latent factors and an autoencoder."""
