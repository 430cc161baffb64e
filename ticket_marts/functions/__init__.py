"""Column expressions for the helpdesk's business rules. All run natively in the JVM."""
