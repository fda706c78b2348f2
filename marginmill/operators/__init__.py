"""DataFrame transformations.

Most are lazy. Those that reuse an intermediate result compute it eagerly and materialize it in a
scratch table.
"""
