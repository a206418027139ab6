"""DataFrame-to-DataFrame operators of the audience job, one module per concern."""
