"""Member network: the sponsor hierarchy and identity resolution across accounts."""
