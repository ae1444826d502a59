"""Idempotent maintenance jobs that update and compact the stored layers."""
