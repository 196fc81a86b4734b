"""Point-of-sale (POS) data: dBase ingestion and reports on products, prices and baskets."""
