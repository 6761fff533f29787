"""The published models: two views over the fact table and two marts built from them."""
