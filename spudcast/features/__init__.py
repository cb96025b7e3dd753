"""Fitted transformers that turn wells and requests into model inputs."""
