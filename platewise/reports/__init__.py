"""Reports implemented as DataFrame transformations. Monetary amounts use exact decimals throughout."""
