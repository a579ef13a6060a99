"""The bike-share models and reports assembled from operators."""
