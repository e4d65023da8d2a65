"""Readers: table loading, export landing log, folder listings, XML exports and METS documents."""
