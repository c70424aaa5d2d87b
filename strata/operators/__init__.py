"""DataFrame-to-DataFrame operators of the retail job; each works on batch and streaming input."""
