-- Persons grouped by everyone they can reach through shared accounts.
WITH RECURSIVE known AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customers
    WHERE customer_unique_id IS NOT NULL
), reach(person, reached) AS (
    SELECT person, person FROM known
    UNION
    SELECT reach.person, other.person
    FROM reach
    JOIN known ON known.person = reached
    JOIN known AS other ON other.customer_id = known.customer_id
)
SELECT person AS customer_unique_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY person
