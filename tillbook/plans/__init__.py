"""The shop's business logic as DataFrame transformations. Monetary values remain exact decimals in this layer."""
