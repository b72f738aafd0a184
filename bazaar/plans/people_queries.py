"""Customer and employee queries over a folder of shop tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import people
from bazaar.operators.codes import assign_customer_codes, assign_employee_codes
from bazaar.plans.body_sql import decoded_requests_sql as _decoded
from bazaar.plans.body_sql import latest_accepted_sql as _latest
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables

CUSTOMER_LOOKUP_ROUTES = ["/customers/:customer_id", "/admin/customers/:customer_id"]
CUSTOMER_EDIT_ROUTES = ["/customers/:customer_id", "/admin/customers/:customer_id"]


def customer_directory_query(spark: SparkSession, root: str) -> DataFrame:
    return people.customer_directory(ShopTables(spark, root).shoppers)


def employee_roster_query(spark: SparkSession, root: str) -> DataFrame:
    return people.employee_roster(ShopTables(spark, root).staff)


def lookup_customers_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return people.lookup_customers(t.shoppers, requests_for(t.api_requests, "GET", CUSTOMER_LOOKUP_ROUTES))


def match_customers_by_email_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return people.match_customers_by_email(t.shoppers, requests_for(t.api_requests, "POST", "/LoginCustomer"))


def lookup_employees_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    lookups = requests_for(t.api_requests, "GET", "/admin/employees/:employee_id")
    logins = requests_for(t.api_requests, "POST", "/Login")
    return people.lookup_employees(t.staff, lookups, logins)


def assign_customer_codes_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    batch = people.signup_batch(requests_for(t.api_requests, "POST", "/customers"))
    return assign_customer_codes(batch, t.shoppers)


def add_customers_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    new = people.add_customers(t.shoppers, requests_for(t.api_requests, "POST", "/customers"))
    return new.drop("id")


def update_customers_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    result = people.update_customers(t.shoppers, requests_for(t.api_requests, "PUT", CUSTOMER_EDIT_ROUTES))
    return result.select("id", "customer_id", "firstname", "lastname", "address", "phone", "email", "updated_at")


def assign_employee_codes_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    batch = people.signup_batch(requests_for(t.api_requests, "POST", "/admin/Next_EmployeeID"))
    return assign_employee_codes(batch, t.staff)


def add_employees_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    new = people.add_employees(t.staff, requests_for(t.api_requests, "POST", "/admin/Next_EmployeeID"))
    return new.drop("id")


def update_employees_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    result = people.update_employees(t.staff, requests_for(t.api_requests, "PUT", "/admin/Employee/:emp_id"))
    return result.select("id", "employee_id", "name", "address", "phone", "email", "position", "salary",
                         "updated_at")


# --------------------------------------------------------------------------- reference SQL
# Bodies are read with DuckDB's JSON functions; keys are matched ignoring case
# by lower-casing the object's keys.

CUSTOMER_DIRECTORY_SQL = """
SELECT id, customer_id, firstname, lastname, address, phone, email, created_at FROM shoppers
"""

LOOKUP_CUSTOMERS_SQL = r"""
WITH r AS (
    SELECT DISTINCT ON (seq) seq, regexp_replace(path_key, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k
    FROM api_requests
    WHERE method = 'GET' AND route IN ('/customers/:customer_id', '/admin/customers/:customer_id')
),
m AS (
    SELECT r.seq, r.k, s.*, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
    FROM r LEFT JOIN shoppers s ON s.customer_id = r.k
)
SELECT seq,
       CASE WHEN k IS NULL OR k = '' THEN 'invalid_key' WHEN id IS NOT NULL THEN 'found' ELSE 'not_found' END AS outcome,
       customer_id, firstname, lastname, address, phone, email, created_at
FROM m WHERE rn = 1
"""

EMPLOYEE_ROSTER_SQL = "SELECT id, employee_id, name, address, phone, email, position, salary, hire_date, created_at, updated_at FROM staff"

ASSIGN_EMPLOYEE_CODES_SQL = """
WITH b AS (
    SELECT DISTINCT seq FROM api_requests
    WHERE method = 'POST' AND route = '/admin/Next_EmployeeID'
      AND try(json_type(body::JSON)) = 'OBJECT'
),
base AS (
    SELECT COALESCE(MAX(CAST(substr(employee_id, 4) AS BIGINT)), 0) AS n
    FROM staff WHERE regexp_full_match(employee_id, 'EMP[0-9]+')
)
SELECT seq, printf('EMP%03d', base.n + row_number() OVER (ORDER BY seq)) AS employee_id FROM b, base
"""

ASSIGN_CUSTOMER_CODES_SQL = """
WITH b AS (
    SELECT DISTINCT seq FROM api_requests
    WHERE method = 'POST' AND route = '/customers' AND try(json_type(body::JSON)) = 'OBJECT'
),
base AS (SELECT COALESCE(MAX(CAST(customer_id AS BIGINT)), 0) AS n FROM shoppers)
SELECT seq, printf('%06d', base.n + row_number() OVER (ORDER BY seq)) AS customer_id FROM b, base
"""

UPDATE_CUSTOMERS_SQL = f"""
WITH l AS ({_latest("PUT", CUSTOMER_EDIT_ROUTES, {"first_name": "string", "last_name": "string", "address": "string?",
                                                   "phone": "string?", "email": "string"})})
SELECT s.id, s.customer_id,
       CASE WHEN l.path_key IS NOT NULL THEN l.first_name ELSE s.firstname END AS firstname,
       CASE WHEN l.path_key IS NOT NULL THEN l.last_name ELSE s.lastname END AS lastname,
       CASE WHEN l.path_key IS NOT NULL THEN l.address ELSE s.address END AS address,
       CASE WHEN l.path_key IS NOT NULL THEN l.phone ELSE s.phone END AS phone,
       CASE WHEN l.path_key IS NOT NULL THEN l.email ELSE s.email END AS email,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE s.updated_at END AS updated_at
FROM shoppers s LEFT JOIN l ON l.path_key = s.customer_id
"""

UPDATE_EMPLOYEES_SQL = f"""
WITH l AS ({_latest("PUT", ["/admin/Employee/:emp_id"], {"name": "string", "address": "string", "phone": "string",
                                                          "email": "string"})})
SELECT s.id, s.employee_id,
       CASE WHEN l.path_key IS NOT NULL THEN l.name ELSE s.name END AS name,
       CASE WHEN l.path_key IS NOT NULL THEN l.address ELSE s.address END AS address,
       CASE WHEN l.path_key IS NOT NULL THEN l.phone ELSE s.phone END AS phone,
       CASE WHEN l.path_key IS NOT NULL THEN l.email ELSE s.email END AS email,
       s.position, s.salary,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE s.updated_at END AS updated_at
FROM staff s LEFT JOIN l ON l.path_key = s.employee_id
"""

MATCH_CUSTOMERS_BY_EMAIL_SQL = f"""
WITH r AS ({_decoded("POST", ["/LoginCustomer"], {"email": "string"})}),
m AS (
    SELECT r.seq, r.ok, CASE WHEN r.ok THEN r.email END AS email, s.customer_id, s.firstname, s.lastname,
           s.email AS matched_email, row_number() OVER (PARTITION BY r.seq ORDER BY s.id) AS rn
    FROM r LEFT JOIN shoppers s ON r.ok AND lower(s.email) = lower(r.email)
)
SELECT seq, email, CASE WHEN NOT ok THEN 'invalid_body' WHEN customer_id IS NOT NULL THEN 'found' ELSE 'not_found' END AS outcome,
       customer_id, firstname, lastname, matched_email
FROM m WHERE rn = 1
"""

LOOKUP_EMPLOYEES_SQL = f"""
WITH k AS (
    SELECT DISTINCT ON (seq) seq, path_key AS key, true AS ok FROM api_requests
    WHERE method = 'GET' AND route = '/admin/employees/:employee_id'
    UNION ALL
    SELECT seq, CASE WHEN ok THEN employee_id END, ok FROM ({_decoded("POST", ["/Login"], {"employee_id": "string"})})
),
m AS (
    SELECT k.seq, k.key, k.ok, s.id, s.employee_id, s.name, s.position, s.email,
           row_number() OVER (PARTITION BY k.seq ORDER BY s.id) AS rn
    FROM k LEFT JOIN staff s ON s.employee_id = k.key
)
SELECT seq, key, CASE WHEN NOT ok THEN 'invalid_body' WHEN id IS NOT NULL THEN 'found' ELSE 'not_found' END AS outcome,
       id, employee_id, name, position, email
FROM m WHERE rn = 1
"""

ADD_CUSTOMERS_SQL = f"""
WITH r AS (SELECT * FROM ({_decoded("POST", ["/customers"], {"first_name": "string", "last_name": "string",
                                                          "email": "string", "password": "string",
                                                          "phone": "string?"})}) WHERE ok),
base AS (SELECT COALESCE(MAX(CAST(customer_id AS BIGINT)), 0) AS n FROM shoppers)
SELECT seq, printf('%06d', base.n + row_number() OVER (ORDER BY seq)) AS customer_id, first_name AS firstname,
       last_name AS lastname, email, phone, NULL::VARCHAR AS address, received_at AS created_at
FROM r, base
"""

ADD_EMPLOYEES_SQL = f"""
WITH r AS (SELECT * FROM ({_decoded("POST", ["/admin/Next_EmployeeID"], {"name": "string", "address": "string",
                                                                      "phone": "string", "email": "string",
                                                                      "position": "string", "password": "string",
                                                                      "salary": "number"})}) WHERE ok),
base AS (SELECT COALESCE(MAX(CAST(substr(employee_id, 4) AS BIGINT)), 0) AS n FROM staff
         WHERE regexp_full_match(employee_id, 'EMP[0-9]+'))
SELECT seq, printf('EMP%03d', base.n + row_number() OVER (ORDER BY seq)) AS employee_id, name, address, phone, email,
       position, salary, CAST(received_at AS DATE) AS hire_date, received_at AS created_at
FROM r, base
"""
