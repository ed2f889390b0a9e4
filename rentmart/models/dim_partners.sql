-- Partners without their contact address.
SELECT * EXCLUDE (email) FROM int_partners
