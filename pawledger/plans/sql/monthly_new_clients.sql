SELECT strftime(first_activity, '%Y-%m') AS month, count(*) AS new_clients FROM pet_owners GROUP BY ALL
