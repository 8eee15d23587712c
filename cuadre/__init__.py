"""Month-end accounting for marketplace sellers, as Spark jobs."""
