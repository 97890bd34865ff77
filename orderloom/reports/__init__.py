"""Reports on revenue, products, promotions and buyers, built from stored or computed marts."""
