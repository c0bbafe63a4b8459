"""SMS message templates and their rendering as Column expressions.

Each of the 21 messages has a service text (for the service sources, BSCS, RR and
SGA) and an equipment text (any other source). A template names its fields in
braces: ``{producto}``, ``{referencia}``, ``{monto}``, ``{descuento}``, ``{fecha}``,
and the parameters ``{marca}`` (sender brand) and ``{contacto}`` (contact line).
A message whose field is NULL is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVICE_SOURCES = ["BSCS", "RR", "SGA"]

DEFAULT_SENDER = "Tu operador"
DEFAULT_CONTACT = "nuestra linea de atencion"

# (service text, equipment text) for messages 1..21.
TEMPLATES: list[tuple[str, str]] = [
    ("{marca}: tu servicio {producto} tiene un saldo de {monto}. Paga con la referencia {referencia}.",
     "{marca}: tu equipo {producto} tiene un saldo de {monto}. Paga con la referencia {referencia}."),
    ("{marca}: evita la suspension de {producto}. Saldo {monto}, referencia {referencia}.",
     "{marca}: evita el reporte de tu equipo {producto}. Saldo {monto}, referencia {referencia}."),
    ("{marca}: recuerda pagar {monto} de {producto} con la referencia {referencia}.",
     "{marca}: recuerda pagar {monto} del equipo {producto} con la referencia {referencia}."),
    ("{marca}: tu cuenta {producto} esta en mora por {monto}. Referencia {referencia}.",
     "{marca}: la cuota de tu equipo {producto} esta en mora por {monto}. Referencia {referencia}."),
    ("{marca}: ponte al dia en {producto}: {monto}. Paga en linea con {referencia}.",
     "{marca}: ponte al dia con tu equipo {producto}: {monto}. Paga en linea con {referencia}."),
    ("{marca}: aun no registramos tu pago de {producto} por {monto}. Referencia {referencia}.",
     "{marca}: aun no registramos el pago de tu equipo {producto} por {monto}. Referencia {referencia}."),
    ("{marca}: normaliza {producto} hoy pagando {monto} con la referencia {referencia}.",
     "{marca}: normaliza tu equipo {producto} hoy pagando {monto} con la referencia {referencia}."),
    ("{marca}: tienes un acuerdo pendiente en {producto} de {monto}. Referencia {referencia}.",
     "{marca}: tienes un acuerdo pendiente del equipo {producto} de {monto}. Referencia {referencia}."),
    ("{marca}: paga {monto} de {producto} y conserva tu servicio. Referencia {referencia}.",
     "{marca}: paga {monto} del equipo {producto} y evita cobros adicionales. Referencia {referencia}."),
    ("{marca}: ultimo aviso para {producto}: saldo {monto}, referencia {referencia}.",
     "{marca}: ultimo aviso para tu equipo {producto}: saldo {monto}, referencia {referencia}."),
    ("{marca}: descuento de {descuento} en {producto}. Paga {monto} antes de {fecha} con la referencia {referencia}.",
     "{marca}: descuento de {descuento} en tu equipo {producto}. Paga {monto} antes de {fecha} con la referencia {referencia}."),
    ("{marca}: tu deuda de {producto} es {monto}. Comunicate a {contacto}. Referencia {referencia}.",
     "{marca}: la deuda de tu equipo {producto} es {monto}. Comunicate a {contacto}. Referencia {referencia}."),
    ("{marca}: {producto} - saldo pendiente {monto} - referencia {referencia}.",
     "{marca}: equipo {producto} - saldo pendiente {monto} - referencia {referencia}."),
    ("{marca}: queremos ayudarte con {producto}. Saldo {monto}. Referencia {referencia}.",
     "{marca}: queremos ayudarte con tu equipo {producto}. Saldo {monto}. Referencia {referencia}."),
    ("{marca}: paga {monto} de {producto} en bancos o en linea con la referencia {referencia}.",
     "{marca}: paga {monto} del equipo {producto} en bancos o en linea con la referencia {referencia}."),
    ("{marca}: usa la referencia {referencia} para pagar {monto} de {producto}.",
     "{marca}: usa la referencia {referencia} para pagar {monto} del equipo {producto}."),
    ("{marca}: tu servicio {producto} puede ser suspendido. Paga {monto}, referencia {referencia}.",
     "{marca}: tu equipo {producto} puede ser bloqueado. Paga {monto}, referencia {referencia}."),
    ("{marca}: si ya pagaste {monto} de {producto}, ignora este mensaje. Referencia {referencia}.",
     "{marca}: si ya pagaste {monto} del equipo {producto}, ignora este mensaje. Referencia {referencia}."),
    ("{marca}: financia el saldo de {producto} ({monto}). Referencia {referencia}, {contacto}.",
     "{marca}: financia el saldo de tu equipo {producto} ({monto}). Referencia {referencia}, {contacto}."),
    ("{marca}: evita intereses en {producto}: paga {monto} con {referencia}.",
     "{marca}: evita intereses en tu equipo {producto}: paga {monto} con {referencia}."),
    ("{marca}: gracias por ser cliente de {producto}. Saldo {monto}, referencia {referencia}.",
     "{marca}: gracias por ser cliente. Saldo de tu equipo {producto}: {monto}, referencia {referencia}."),
]

FIELD = re.compile(r"\{(\w+)\}")


def _render(template: str, fields: dict[str, Column], params: dict[str, str]) -> Column:
    parts: list[Column] = []
    pos = 0
    for m in FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name = m.group(1)
        parts.append(F.lit(params[name]) if name in params else fields[name])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_messages(source: Column, fields: dict[str, Column], sender: str = DEFAULT_SENDER,
                    contact: str = DEFAULT_CONTACT,
                    templates: list[tuple[str, str]] | None = None) -> dict[str, Column]:
    """``SMS_0`` (blank) and ``SMS_1``..``SMS_n`` for each row, service or equipment text."""
    params = {"marca": sender, "contacto": contact}
    out = {"SMS_0": F.lit("")}
    service = source.isin(*SERVICE_SOURCES)
    for i, (svc, eqp) in enumerate(templates or TEMPLATES, start=1):
        out[f"SMS_{i}"] = F.when(service, _render(svc, fields, params)).otherwise(
            _render(eqp, fields, params))
    return out


def render_messages_sql(source: str, fields: dict[str, str], sender: str = DEFAULT_SENDER,
                        contact: str = DEFAULT_CONTACT) -> str:
    """The same messages as SQL select items over named columns (for independent checks)."""
    params = {"marca": sender, "contacto": contact}

    def sql(template: str) -> str:
        pieces: list[str] = []
        pos = 0
        for m in FIELD.finditer(template):
            if m.start() > pos:
                pieces.append("'" + template[pos:m.start()].replace("'", "''") + "'")
            name = m.group(1)
            pieces.append("'" + params[name] + "'" if name in params else fields[name])
            pos = m.end()
        if pos < len(template):
            pieces.append("'" + template[pos:].replace("'", "''") + "'")
        return " || ".join(pieces)

    items = ["'' AS SMS_0"]
    in_list = ", ".join(f"'{s}'" for s in SERVICE_SOURCES)
    for i, (svc, eqp) in enumerate(TEMPLATES, start=1):
        items.append(f"CASE WHEN {source} IN ({in_list}) THEN {sql(svc)} ELSE {sql(eqp)} END AS SMS_{i}")
    return ",\n  ".join(items)
