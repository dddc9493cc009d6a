"""User acquisition: device attribution, ad spend and revenue."""
