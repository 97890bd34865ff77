"""Data from the retired order system, cleaned and conformed to the storefront schema."""
