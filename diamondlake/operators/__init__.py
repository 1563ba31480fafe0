"""DataFrame-to-DataFrame operators. I/O stays in diamondlake.sources and diamondlake.plans."""
